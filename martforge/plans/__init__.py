"""The creature catalogue's layers, checks, refresh and runnable jobs."""
