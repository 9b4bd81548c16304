"""velotide: Spark-native datasets for station-based bike sharing.

Trip records, dock snapshots, station feeds and weather observations are turned into
time-indexed datasets (origin-destination flows, occupancy changes, net demand) and
the tables that describe them (station catalogues, distance matrices, zones, audits).

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
