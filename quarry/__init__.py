"""quarry: table wrangling, feature preparation, model training and evaluation as Spark jobs."""

__version__ = "0.1.0"
