"""DataFrame operators over a :class:`mercata.Tables` bundle."""
