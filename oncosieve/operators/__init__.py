"""DataFrame -> DataFrame operators of the mutation and copy-number filters."""
