"""Decision-log operators: returns, estimated models, value iteration and policies.

Logged steps ``(episode, step, state, action, reward, next_state, continues)``
are the input; nothing here needs a simulator.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..core.keyed import maybe_broadcast


def _chunk_steps(gamma: float) -> int:
    # Largest chunk whose discount factors stay far from double underflow.
    if gamma <= 0 or gamma >= 1:
        return 4096
    return int(max(1, min(4096, math.floor(200.0 / -math.log10(gamma)))))


def discounted_returns(df: DataFrame, episode: str, order: str, reward: str, gamma: float,
                       out: str = "discounted_return", chunk_steps: int | None = None) -> DataFrame:
    """``G = r + γ·G(next logged step)`` within each episode; the last logged step has ``G = r``.

    Episodes are cut into chunks of bounded length by ``order div C``. Inside a
    chunk the suffix sum of ``γ^i·r_i`` runs in descending order (no
    cancellation) and is rescaled by ``γ^-i``; ``C`` keeps ``γ^C`` well above
    underflow. Each chunk then receives the discounted return carried in from
    the chunks after it, found by a reverse scan over the (few) chunks of its
    episode. A very long episode is therefore spread over many tasks.
    """
    g = float(gamma)
    r = F.coalesce(F.col(reward).cast("double"), F.lit(0.0))
    if g == 0.0:
        return df.withColumn(out, r)
    c = chunk_steps or _chunk_steps(g)
    x = df.withColumn("_r", r).withColumn("_chunk", F.floor(F.col(order) / F.lit(c)).cast("long"))
    w_idx = Window.partitionBy(episode, "_chunk").orderBy(order)
    x = x.withColumn("_idx", (F.row_number().over(w_idx) - 1).cast("double"))
    w_suffix = Window.partitionBy(episode, "_chunk").orderBy(F.col(order).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_local", F.sum(F.pow(F.lit(g), F.col("_idx")) * F.col("_r")).over(w_suffix)
                     / F.pow(F.lit(g), F.col("_idx")))
    chunks = x.groupBy(episode, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_local", "_idx").alias("_first"))
    per_ep = chunks.groupBy(episode).agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_n", "_first"))).alias("_cs"))
    init = F.struct(F.lit(0.0).alias("g"),
                    F.array().cast("array<struct<_chunk:bigint,carry:double>>").alias("out"))
    scan = F.aggregate(
        F.reverse("_cs"), init,
        lambda acc, e: F.struct(
            (e["_first"] + F.pow(F.lit(g), e["_n"].cast("double")) * acc["g"]).alias("g"),
            F.concat(F.array(F.struct(e["_chunk"].alias("_chunk"), acc["g"].alias("carry"))), acc["out"]).alias("out")))
    carries = per_ep.select(episode, F.explode(scan["out"]).alias("_c")) \
        .select(episode, F.col("_c._chunk").alias("_chunk"), F.col("_c.carry").alias("_carry"))
    joined = x.join(carries, [episode, "_chunk"], "inner").join(chunks.select(episode, "_chunk", "_n"), [episode, "_chunk"])
    res = joined.withColumn(out, F.col("_local") + F.pow(F.lit(g), F.col("_n") - F.col("_idx")) * F.col("_carry"))
    return res.drop("_r", "_chunk", "_idx", "_local", "_carry", "_n")


def standardize(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - mean) / population std over all rows; 0 when the std is 0."""
    m = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    mean = float(m["m"]) if m["m"] is not None else 0.0
    std = float(m["s"]) if m["s"] is not None else 0.0
    if std == 0.0:
        return df.withColumn(out, F.lit(0.0))
    return df.withColumn(out, (F.col(col) - F.lit(mean)) / F.lit(std))


def transition_model(steps: DataFrame) -> DataFrame:
    """Transition probability, mean reward and terminal share per (state, action, next_state)."""
    c = steps.groupBy("state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg("reward").alias("mean_reward"),
        F.avg((F.col("continues") == 0).cast("double")).alias("terminal_share"))
    w = Window.partitionBy("state", "action")
    return c.select("state", "action", "next_state", F.col("n_steps").cast("long"),
                    (F.col("n_steps") / F.sum("n_steps").over(w)).alias("probability"),
                    "mean_reward", "terminal_share")


def _bellman_rounds(model: pd.DataFrame, gamma: float, tol: float, max_iter: int, q0: pd.DataFrame | None,
                    done_iter: int, every: int):
    """Run up to ``every`` synchronous Bellman updates on a state-space-sized model."""
    states = np.unique(np.concatenate([model["state"].to_numpy(), model["next_state"].to_numpy()]))
    sidx = {s: i for i, s in enumerate(states)}
    pairs = model[["state", "action"]].drop_duplicates().sort_values(["state", "action"]).reset_index(drop=True)
    pidx = {(s, a): i for i, (s, a) in enumerate(zip(pairs["state"], pairs["action"]))}
    row_pair = np.array([pidx[(s, a)] for s, a in zip(model["state"], model["action"])])
    row_next = np.array([sidx[s] for s in model["next_state"]])
    pair_state = np.array([sidx[s] for s in pairs["state"]])
    p = model["probability"].to_numpy(np.float64)
    r = np.nan_to_num(model["mean_reward"].to_numpy(np.float64), nan=0.0)
    cont = 1.0 - model["terminal_share"].to_numpy(np.float64)
    q = np.zeros(len(pairs))
    if q0 is not None and len(q0):
        m = {(s, a): v for s, a, v in zip(q0["state"], q0["action"], q0["q_value"])}
        q = np.array([m.get((s, a), 0.0) for s, a in zip(pairs["state"], pairs["action"])])
    it = done_iter
    converged = False
    for _ in range(every):
        if it >= max_iter:
            break
        v = np.full(len(states), -np.inf)
        np.maximum.at(v, pair_state, q)
        v[~np.isfinite(v)] = 0.0
        contrib = p * (r + gamma * cont * v[row_next])
        q_new = np.zeros(len(pairs))
        np.add.at(q_new, row_pair, contrib)
        it += 1
        delta = np.max(np.abs(q_new - q)) if len(q) else 0.0
        q = q_new
        if delta <= tol:
            converged = True
            break
    out = pairs.copy()
    out["q_value"] = q
    out["iterations"] = it
    out["converged"] = converged
    return out


def q_iteration(model: DataFrame, gamma: float, tol: float = 1e-9, max_iter: int = 10_000,
                checkpoint_every: int = 50) -> DataFrame:
    """Synchronous value iteration over an estimated model until no Q changes by more than ``tol``.

    The model has one row per (state, action, next_state) seen, so its size is
    bounded by the state space, not by the log. Each round of
    ``checkpoint_every`` updates runs in one task over the model, and the Q
    table is checkpointed after every round; a lost executor costs at most
    one round.
    """
    spark = model.sparkSession
    m = model.select("state", "action", "next_state", "probability", "mean_reward", "terminal_share") \
        .coalesce(1).cache()
    q = None
    done = 0
    schema = "state int, action int, q_value double, iterations int, converged boolean"
    while True:
        prev = q
        prev_iter = done
        q_rows = None if prev is None else prev.select("state", "action", "q_value")

        def one_round(it, q_rows_local=q_rows.toPandas() if q_rows is not None else None, start=prev_iter):
            frames = [pdf for pdf in it]
            mdl = pd.concat(frames) if frames else pd.DataFrame(
                columns=["state", "action", "next_state", "probability", "mean_reward", "terminal_share"])
            if len(mdl) == 0:
                return
            yield _bellman_rounds(mdl, gamma, tol, max_iter, q_rows_local, start, checkpoint_every)

        q = m.mapInPandas(one_round, schema).checkpoint(eager=True)
        info = q.agg(F.max("iterations").alias("it"), F.min(F.col("converged").cast("int")).alias("c")).first()
        if info["it"] is None:
            return q.select("state", "action", "q_value", "iterations")
        done = int(info["it"])
        if info["c"] == 1 or done >= max_iter:
            return q.select("state", "action", "q_value", F.col("iterations").cast("int"))


def greedy_policy(q: DataFrame) -> DataFrame:
    """Best action per state (ties to the smaller action) and its value."""
    best = q.groupBy("state").agg(F.max(F.struct("q_value", (-F.col("action")).alias("neg"))).alias("b"))
    return best.select("state", (-F.col("b.neg")).cast("int").alias("best_action"), F.col("b.q_value").alias("value"))


def td_targets(steps: DataFrame, q: DataFrame, policy: DataFrame, gamma: float) -> DataFrame:
    """``r + continues·γ·V(next_state)`` per step and its error against ``Q(state, action)``."""
    v = maybe_broadcast(policy.select(F.col("state").alias("next_state"), F.col("value").alias("_v")))
    qq = maybe_broadcast(q.select("state", "action", F.col("q_value").alias("_q")))
    t = steps.join(v, "next_state", "left").join(qq, ["state", "action"], "left")
    target = F.coalesce(F.col("reward"), F.lit(0.0)) + F.col("continues") * F.lit(gamma) * F.coalesce(F.col("_v"), F.lit(0.0))
    return t.select("episode_id", "step", target.alias("target"), (target - F.col("_q")).alias("td_error"))


def state_distribution(steps: DataFrame, n_steps: int, end_state: int = -1) -> DataFrame:
    """Probability of each state after 1…n steps, from step-0 states and a pooled step matrix."""
    starts = steps.filter(F.col("step") == 0).select("episode_id", "state").distinct()
    start = starts.groupBy("state").agg(F.count(F.lit(1)).alias("k"))
    total = start.agg(F.sum("k")).first()[0] or 0
    dist = start.select("state", (F.col("k") / F.lit(float(max(total, 1)))).alias("p"))
    moved = steps.select("state", F.when(F.col("continues") == 0, F.lit(end_state)).otherwise(F.col("next_state")).alias("to"))
    m = moved.groupBy("state", "to").agg(F.count(F.lit(1)).alias("k"))
    m = m.withColumn("prob", F.col("k") / F.sum("k").over(Window.partitionBy("state"))).drop("k")
    sources = m.select("state").distinct()
    everything = m.select(F.col("to").alias("state")).union(steps.select("state")).union(start.select("state")) \
        .union(F.broadcast(steps.sparkSession.range(1).select(F.lit(end_state).alias("state")))).distinct()
    stay = everything.join(sources, "state", "left_anti").select("state", F.col("state").alias("to"), F.lit(1.0).alias("prob"))
    matrix = F.broadcast(m.unionByName(stay).cache())
    # The distribution and the step matrix are state-space sized, independent of the log's length.
    spark = steps.sparkSession
    schema = "step int, state int, p double"
    rows = []
    for k in range(1, n_steps + 1):
        # One row per state: each step is computed from the materialised previous one.
        step_rows = dist.join(matrix, "state").groupBy("to").agg(F.sum(F.col("p") * F.col("prob")).alias("p")) \
            .collect()
        rows += [(k, int(r["to"]), float(r["p"])) for r in step_rows]
        dist = spark.createDataFrame([(int(r["to"]), float(r["p"])) for r in step_rows], "state int, p double")
    res = spark.createDataFrame(rows, schema)
    return res.filter(F.col("p") > 0).select("step", "state", F.col("p").alias("probability"))


def episode_summary(steps: DataFrame) -> DataFrame:
    """Mean, population std, min and max of episode total reward per policy, with mean length."""
    ep = steps.groupBy("policy", "episode_id").agg(
        F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("length"))
    return ep.groupBy("policy").agg(
        F.count(F.lit(1)).cast("long").alias("n_episodes"), F.avg("total").alias("mean_total"),
        F.stddev_pop("total").alias("std_total"), F.min("total").alias("min_total"),
        F.max("total").alias("max_total"), F.avg("length").cast("double").alias("mean_length"))
