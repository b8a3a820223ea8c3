"""lampwire: a Spark-native message bus toolkit.

QR scans and web form posts become JSON messages that travel along a chain of
broker topics, get archived as documents, lose chosen payload fields and end
up as flashlight commands on devices.  Every step is a DataFrame operator that
runs the same way over landed batch tables and Structured Streaming inputs.
"""

__version__ = "0.1.0"
