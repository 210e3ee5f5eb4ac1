"""isotherm: daily temperature forecasting as Spark DataFrame jobs.

Raw station readings become clean daily series, lag features, scaled samples and
time-ordered splits; small LSTM forecasters are trained and applied on executors;
forecast requests are scored in batch or as streams; and the service's request log
is aggregated into usage and latency metrics.
"""

__version__ = "0.1.0"
