"""Column expressions shared by the jobs. None of them runs Python on the executors."""
