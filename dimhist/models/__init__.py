"""Models trained on a dimension or its source feed, used to plan and validate loads."""
