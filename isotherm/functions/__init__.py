"""Column expressions and the NumPy LSTM kernel used inside Spark tasks."""
