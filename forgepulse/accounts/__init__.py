"""Account profiles built from stored records and raw lookup responses."""
