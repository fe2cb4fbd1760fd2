"""Fleet utilisation and redistribution queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import fleet, vehicles
from kerbwatch.sources.inputs import read_table


def daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drop-offs and battery levels by zone and local-time daypart."""
    return fleet.daypart_profile(
        read_table(spark, data_dir, "ride_events"),
        read_table(spark, data_dir, "service_zones"),
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow of scooters for each zone."""
    return fleet.net_flow(read_table(spark, data_dir, "ride_events"))


def approx_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle and rider counts per zone, both daily and overall."""
    return fleet.estimated_reach(read_table(spark, data_dir, "ride_events"))


def fleet_redistribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scooter distribution by zone after 1, 3 and 10 rides without rebalancing."""
    transitions = fleet.compute_zone_transitions(
        read_table(spark, data_dir, "ride_events"),
        read_table(spark, data_dir, "service_zones"),
    )
    return fleet.project_zone_shares(transitions, rides=(1, 3, 10))


def battery_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parked scooters per zone and window, and how many have a critically low battery."""
    return vehicles.availability(read_table(spark, data_dir, "ride_events"))


def vehicle_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scooter relocations and battery swaps between consecutive rides."""
    return vehicles.service_log(read_table(spark, data_dir, "ride_events"))
