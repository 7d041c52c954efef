"""Statistical and predictive models, fitted on Spark.

Predictive models are trained on rows before a cutoff date and evaluated on later rows, mirroring
production use. Model artifacts are written to a caller-supplied directory, which must be new.
"""
