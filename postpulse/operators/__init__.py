"""DataFrame-to-DataFrame operators: de-duplication, counting, top-k, selection, labels, search."""
