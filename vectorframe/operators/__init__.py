"""DataFrame-to-DataFrame operators: validity, statistics, scaling,
clustering, embedding, labels, row order, networks and metrics."""
