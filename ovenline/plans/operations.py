"""Jobs for running the shop: kitchen, couriers, waiting times, forecasts and customers.

Each function takes a session and the folder holding the raw tables as ``<name>.parquet`` and
returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ovenline.operators import cohorts, forecast, ledger, tickets, trips, waiting
from ovenline.sources.tables import deliveries, order_lines, read_raw

#: Forecasts cover the four weeks from this day, the last ones on record, so they can be held against what came.
FORECAST_START = dt.date(2022, 12, 4)


def order_to_delivery_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long customers wait from order to delivery, per hour of day."""
    return waiting.order_to_delivery_minutes(order_lines(spark, base_dir), deliveries(spark, base_dir))


def couriers_out_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most couriers out at one moment of each hour, to plan how many are needed."""
    return trips.couriers_out_per_hour(deliveries(spark, base_dir))


def courier_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each courier's shifts with the minutes on the road, as a basis for pay and rest times."""
    return trips.courier_shifts(deliveries(spark, base_dir))


def _menu(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_raw(spark, base_dir, name) for name in ("pizza_names", "pizza_recipes", "pizza_toppings")]


def kitchen_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """A ticket for every ordered pizza: its toppings after all changes, and the customer's notes."""
    return tickets.kitchen_tickets(order_lines(spark, base_dir), *_menu(spark, base_dir))


def custom_pizza_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas that customers put together and the menu doesn't offer, as ideas for new products."""
    return tickets.custom_pizza_popularity(order_lines(spark, base_dir), *_menu(spark, base_dir))


def hourly_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pizzas expected in each hour of four weeks, to plan ovens and staff, beside those ordered."""
    return forecast.hourly_demand_forecast(order_lines(spark, base_dir), FORECAST_START)


def customer_return_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each customer is to order again within four weeks, so that offers reach those about to stay away."""
    return forecast.customer_return_forecast(order_lines(spark, base_dir), FORECAST_START)


def customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What share of the customers who first ordered in a month order again in each later month."""
    return cohorts.customer_retention_cohorts(order_lines(spark, base_dir))


def daily_headline_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline totals as they stood at the end of every past day."""
    return cohorts.daily_headline_history(order_lines(spark, base_dir), deliveries(spark, base_dir))


def order_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with its outcome, so that support and reports share one account."""
    return ledger.order_ledger(order_lines(spark, base_dir), deliveries(spark, base_dir))
