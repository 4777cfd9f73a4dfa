"""End-to-end flows: bronze -> silver -> gold -> recommendations."""
