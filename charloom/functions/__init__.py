"""Column expressions and Arrow-batch kernels shared by the operators."""
