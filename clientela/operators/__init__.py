"""DataFrame-in, DataFrame-out operators on sales, the message log, customers and targets."""
