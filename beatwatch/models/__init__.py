"""Models fitted on Spark. They are deterministic: the same input rows give the same result."""
