"""Decision-log jobs over ``transitions``: returns, estimated model, Q-values and policies.

Exact repeated rows count once everywhere (``distinct_steps``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..core.keyed import uniform
from ..core.position import position_within
from ..operators import episodes as ep
from ..sources.tables import read_table

RETURN_DISCOUNT = 0.95
Q_DISCOUNT = 0.99
SEED = 42


def distinct_steps(spark: SparkSession, root: str) -> DataFrame:
    """Logged steps with exact repeats removed."""
    cols = ["episode_id", "step", "state", "action", "reward", "next_state", "continues", "policy"]
    return read_table(spark, root, "transitions", cols).distinct()


def episode_returns(spark: SparkSession, root: str) -> DataFrame:
    """Discounted return (γ = 0.95) of every logged step within its episode."""
    s = distinct_steps(spark, root)
    r = ep.discounted_returns(s, "episode_id", "step", "reward", RETURN_DISCOUNT)
    return r.select("episode_id", "step", "policy", "discounted_return")


EPISODE_RETURNS_SQL = """
WITH s AS (SELECT DISTINCT episode_id, step, state, action, reward, next_state, continues, policy FROM transitions),
k AS (SELECT *, coalesce(reward, 0.0) AS r,
             row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1 AS i FROM s)
SELECT episode_id, step, policy,
       sum(pow(0.95, i) * r) OVER (PARTITION BY episode_id ORDER BY step DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / pow(0.95, i)
       AS discounted_return
FROM k
"""


def normalized_returns(spark: SparkSession, root: str) -> DataFrame:
    """Discounted returns standardised over all steps (population std), policy-gradient weights."""
    r = episode_returns(spark, root).cache()
    return ep.standardize(r, "discounted_return", "normalized").select("episode_id", "step", "normalized")


NORMALIZED_RETURNS_SQL = f"""
WITH g AS ({EPISODE_RETURNS_SQL.strip()}),
m AS (SELECT avg(discounted_return) AS mu, stddev_pop(discounted_return) AS sd FROM g)
SELECT episode_id, step, CASE WHEN sd = 0 THEN 0.0 ELSE (discounted_return - mu) / sd END AS normalized FROM g, m
"""


def policy_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Which actions each state should take more or less often: one policy-gradient step from the log.

    The logged shares of the actions of a state are its policy, a softmax over
    one preference per action. ``gradient`` is the mean over all steps of the
    normalised return times the gradient of the log-probability of the action
    taken. Sums per state and action suffice for it.
    """
    steps = ep.discounted_returns(distinct_steps(spark, root), "episode_id", "step", "reward", RETURN_DISCOUNT) \
        .select("state", "action", "discounted_return").cache()
    cells = ep.standardize(steps, "discounted_return", "weight").groupBy("state", "action") \
        .agg(F.count(F.lit(1)).alias("n_steps"), F.sum("weight").alias("weight"))
    state = Window.partitionBy("state")
    share = F.col("n_steps") / F.sum("n_steps").over(state)
    push = (F.col("weight") - share * F.sum("weight").over(state)) / F.lit(float(max(steps.count(), 1)))
    return cells.select("state", "action", "n_steps", share.alias("probability"), push.alias("gradient"))


POLICY_GRADIENT_SQL = f"""
WITH s AS (SELECT DISTINCT episode_id, step, state, action, reward, next_state, continues, policy FROM transitions),
w AS ({NORMALIZED_RETURNS_SQL.strip()}),
p AS (SELECT state, action, count(*) / sum(count(*)) OVER (PARTITION BY state) AS probability FROM s GROUP BY state, action)
SELECT p.state, p.action, count(*) FILTER (s.action = p.action) AS n_steps, p.probability,
       sum(w.normalized * (CASE WHEN s.action = p.action THEN 1 ELSE 0 END - p.probability)) / (SELECT count(*) FROM s) AS gradient
FROM p JOIN s ON s.state = p.state JOIN w ON w.episode_id = s.episode_id AND w.step = s.step
GROUP BY p.state, p.action, p.probability
"""


def transition_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated transition probabilities, mean rewards and terminal shares."""
    return ep.transition_model(distinct_steps(spark, root))


TRANSITION_MODEL_SQL = """
WITH s AS (SELECT DISTINCT episode_id, step, state, action, reward, next_state, continues, policy FROM transitions),
c AS (SELECT state, action, next_state, count(*) AS n_steps, avg(reward) AS mean_reward,
             avg(CASE WHEN continues = 0 THEN 1.0 ELSE 0.0 END) AS terminal_share FROM s GROUP BY ALL)
SELECT state, action, next_state, n_steps, n_steps / sum(n_steps) OVER (PARTITION BY state, action) AS probability,
       mean_reward, terminal_share FROM c
"""


def q_value_iteration(spark: SparkSession, root: str) -> DataFrame:
    """Q-values (γ = 0.99) by synchronous Bellman updates over the estimated model."""
    return ep.q_iteration(transition_model(spark, root), Q_DISCOUNT)


def greedy_policy(spark: SparkSession, root: str) -> DataFrame:
    """Best logged action per state under the iterated Q-values."""
    return ep.greedy_policy(q_value_iteration(spark, root))


def td_targets(spark: SparkSession, root: str) -> DataFrame:
    """Temporal-difference target and error of each logged step."""
    q = q_value_iteration(spark, root).cache()
    return ep.td_targets(distinct_steps(spark, root), q, ep.greedy_policy(q), Q_DISCOUNT)


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    """State probabilities after 1 to 10 steps from logged starts and the pooled step matrix."""
    return ep.state_distribution(distinct_steps(spark, root), 10)


STATE_DISTRIBUTION_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT episode_id, step, state, action, reward, next_state, continues, policy FROM transitions),
st AS (SELECT DISTINCT episode_id, state FROM s WHERE step = 0),
p0 AS (SELECT state, count(*) / (SELECT count(*) FROM st) AS p FROM st GROUP BY state),
mv AS (SELECT state, CASE WHEN continues = 0 THEN -1 ELSE next_state END AS nxt FROM s),
m0 AS (SELECT state, nxt, count(*) / sum(count(*)) OVER (PARTITION BY state) AS prob FROM mv GROUP BY state, nxt),
alls AS (SELECT nxt AS state FROM m0 UNION SELECT state FROM s UNION SELECT -1),
m AS (SELECT * FROM m0 UNION ALL
      SELECT state, state, 1.0 FROM alls WHERE state NOT IN (SELECT state FROM m0)),
d(step, state, p) AS (
  SELECT 0, state, p FROM p0
  UNION ALL
  SELECT d.step + 1, m.nxt, sum(d.p * m.prob) FROM d JOIN m ON d.state = m.state WHERE d.step < 10
  GROUP BY d.step + 1, m.nxt)
SELECT CAST(step AS INTEGER) AS step, CAST(state AS INTEGER) AS state, p AS probability
FROM d WHERE step >= 1 AND p > 0
"""


def policy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Episode total reward per policy: mean, population std, min, max and mean length."""
    return ep.episode_summary(distinct_steps(spark, root))


POLICY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT episode_id, step, state, action, reward, next_state, continues, policy FROM transitions),
e AS (SELECT policy, episode_id, coalesce(sum(reward), 0.0) AS total, count(*) AS length FROM s GROUP BY ALL)
SELECT policy, count(*) AS n_episodes, avg(total) AS mean_total, stddev_pop(total) AS std_total,
       min(total) AS min_total, max(total) AS max_total, CAST(avg(length) AS DOUBLE) AS mean_length
FROM e GROUP BY policy
"""


def epsilon_greedy_actions(spark: SparkSession, root: str) -> DataFrame:
    """An action for every logged step by ε-greedy exploration and by sampling from softmax(Q).

    Steps are replayed in log order (``logged_at``); ε falls linearly from
    1.0 to 0.1 over the replay. With probability ε a uniformly drawn action
    among those logged in the state is taken, otherwise the greedy action.
    ``sampled_action`` instead draws from the softmax of the state's Q-values.
    Draws are keyed by (seed, episode, step), so they repeat exactly.
    """
    raw = read_table(spark, root, "transitions",
                     ["episode_id", "step", "state", "action", "reward", "next_state", "continues", "policy", "logged_at"]) \
        .dropDuplicates(["episode_id", "step"])
    n = raw.count()
    ordered = position_within(raw.withColumn("_t", F.col("logged_at").cast("double")), [],
                              [F.col("_t"), F.col("episode_id"), F.col("step")], "_t", out="replay_step", n_rows=n)
    q = q_value_iteration(spark, root).cache()
    policy = ep.greedy_policy(q)
    actions = q.groupBy("state").agg(
        F.array_sort(F.collect_list(F.struct("action", "q_value"))).alias("acts"))
    eps = F.greatest(F.lit(0.1), F.lit(1.0) - F.lit(0.9) * F.col("replay_step") / F.lit(float(max(n - 1, 1))))
    x = ordered.join(F.broadcast(policy), "state", "left").join(F.broadcast(actions), "state", "left") \
        .withColumn("epsilon", eps) \
        .withColumn("_u", uniform(SEED, "episode_id", "step", F.lit("explore"))) \
        .withColumn("_v", uniform(SEED, "episode_id", "step", F.lit("pick"))) \
        .withColumn("_w", uniform(SEED, "episode_id", "step", F.lit("sample")))
    explore = F.col("_u") < F.col("epsilon")
    k = F.size("acts")
    random_action = F.element_at("acts", (F.floor(F.col("_v") * k) + 1).cast("int"))["action"]
    mx = F.array_max(F.transform("acts", lambda a: a["q_value"]))
    weights = F.transform("acts", lambda a: F.exp(a["q_value"] - mx))
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
    cum = F.transform(weights, lambda w, i: F.aggregate(F.slice(weights, 1, i + 1), F.lit(0.0), lambda a, b: a + b) / total)
    pick = F.array_position(F.transform(cum, lambda c: c > F.col("_w")), True)
    sampled = F.element_at("acts", F.greatest(pick.cast("int"), F.lit(1)))["action"]
    return x.select("episode_id", "step", "state", F.col("replay_step").cast("long"), "epsilon",
                    explore.alias("explored"),
                    F.when(explore, random_action).otherwise(F.col("best_action")).cast("int").alias("chosen_action"),
                    sampled.cast("int").alias("sampled_action"))
