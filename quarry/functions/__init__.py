"""Column-level functions: text normalisation, HTML, stemming, arrays."""
