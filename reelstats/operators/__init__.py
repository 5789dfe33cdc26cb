"""DataFrame -> DataFrame transforms.  None of them runs an action, caches,
or creates a session; the caller decides what to persist or write."""
