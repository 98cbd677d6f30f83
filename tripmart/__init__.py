"""tripmart: a Spark-native trip mart.

Lands monthly trip files from several fleets, conforms them to one schema,
keeps each trip's latest delivery, drops invalid trips, and publishes a daily
revenue fact and an hourly origin-destination demand fact, with audits and
reports over every layer.  Everything runs on Spark's DataFrame API.
"""

__version__ = "0.1.0"
