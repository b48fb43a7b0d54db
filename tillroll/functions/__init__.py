"""Column helpers: calendar keys, integer arithmetic, output typing, ordering."""
