"""User behaviour and event volume models, trained with Spark on the event store."""
