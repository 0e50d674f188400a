"""DataFrame transforms and reports over records, landing folders,
checkpoints and delivery targets."""
