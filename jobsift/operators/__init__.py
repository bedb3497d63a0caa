"""DataFrame operators of the posting pipeline."""
