"""Data masking for names, locations and measures. It provides no formal privacy guarantee."""
