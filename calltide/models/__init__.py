"""Models trained on the call history."""
