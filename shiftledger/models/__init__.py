"""Models trained on attendance history. Training and scoring both run as Spark jobs."""
