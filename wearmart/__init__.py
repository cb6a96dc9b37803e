"""Usage reporting for connected prostheses, built on PySpark.

This package aggregates device telemetry by hour, user and device, enriches it with customer
details, stores the result in a reporting mart and serves each user their own data.
"""

__version__ = "0.1.0"
