"""The billing queue read as a stream."""
