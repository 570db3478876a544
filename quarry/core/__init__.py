"""Shared scale helpers: session storage, keyed randomness, positions, quantiles, neighbours, moments."""
