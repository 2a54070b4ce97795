"""Tables updated incrementally from new deliveries, shared by the batch and streaming jobs."""
