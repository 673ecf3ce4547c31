"""Models trained on play history. Features are built in Spark, and models are fitted with MLlib or plain aggregations."""
