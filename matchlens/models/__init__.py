"""Feature assembly, scaling, regression and classification on ``pyspark.ml``."""
