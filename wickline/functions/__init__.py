"""Column expressions and array kernels shared by the operators."""
