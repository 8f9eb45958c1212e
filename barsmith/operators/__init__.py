"""DataFrame-to-DataFrame operators of the quote pipeline."""
