"""DataFrame -> DataFrame operators of the reminder service."""
