"""One name for each borough, street, vehicle type and factor, however it was spelled when it landed."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashstar.functions.keys import key_sql
from crashstar.operators.normalize import UNKNOWN
from crashstar.operators.star import INCIDENTS_CTE
from crashstar.plans.loading import refresh_views
from crashstar.plans.warehouse import Warehouse
from crashstar.schemas import LOCATION_FIELDS

_STREETS = ["on_street_name", "cross_street_name", "off_street_name"]


def _named(attribute: str, column: str) -> str:
    return f"named_struct('attribute', '{attribute}', 'spelling', {column})"


_PLACE = f"array({', '.join([_named('borough', 'borough'), *[_named('street', s) for s in _STREETS]])})"


def spellings(incidents: DataFrame) -> DataFrame:
    """(attribute, spelling, occurrences) of every name in normalised incidents."""
    lists = {"vehicle_type": "vehicle_types", "factor": "contributing_factors"}
    names = ", ".join([_PLACE, *[f"transform({c}, e -> {_named(a, 'e')})" for a, c in lists.items()]])
    return incidents.selectExpr(f"inline(concat({names}))").groupBy("attribute", "spelling").agg(F.count("*").alias("occurrences"))


@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark has no function for."""
    return names.str.normalize("NFC")


def conformed_names(spelled: DataFrame) -> DataFrame:
    """Adds ``conformed`` to :func:`spellings`: the most frequent clean form among all that differ in case only.

    A clean form has single spaces, none at its ends, and is never empty. Ties go to the lowest one.
    """
    clean = rf"coalesce(nullif(trim(regexp_replace(_composed, r'[\x20\x09-\x0D]+', ' ')), ''), '{UNKNOWN}')"
    cleaned = spelled.withColumn("_composed", _composed("spelling")).selectExpr("*", f"{clean} AS _clean").selectExpr("*", "upper(_clean) AS _variant")
    counted = cleaned.groupBy("attribute", "_variant", "_clean").agg(F.sum("occurrences").alias("_n"))
    best = counted.groupBy("attribute", "_variant").agg(F.expr("min_by(_clean, struct(-_n, _clean))").alias("conformed"))
    return cleaned.join(best, ["attribute", "_variant"]).select("attribute", "spelling", "conformed", "occurrences")


def conform_warehouse(warehouse: Warehouse, incidents: DataFrame) -> DataFrame:
    """Give every dimension its conformed names and point the fact to them; returns the names that occur.

    ``incidents`` are those of the warehouse, normalised: they decide which
    spelling is the most frequent, since the warehouse keeps only the first factor of each.
    All tables change at the same moment, and only if a name has to. The stored
    views are refreshed in every run, so a repeated run completes one that crashed.
    """
    fact, locations = warehouse.fact(), warehouse.read("dim_location")
    vehicles, factors = warehouse.read("dim_vehicle"), warehouse.read("dim_contributing_factor")
    stored = [
        locations.selectExpr(f"inline({_PLACE})"),
        vehicles.selectExpr("'vehicle_type' AS attribute", "vehicle_type AS spelling"),
        factors.selectExpr("'factor' AS attribute", "factor_description AS spelling"),
    ]
    # Names that are stored but occur in no incident, as the UNKNOWN factor, follow the others.
    spelled = spellings(incidents)
    for held in stored:
        spelled = spelled.unionAll(held.distinct().selectExpr("*", "0L AS occurrences"))
    spelled = spelled.where("spelling IS NOT NULL").groupBy("attribute", "spelling").agg(F.sum("occurrences").alias("occurrences"))
    names, _ = warehouse.stage(conformed_names(spelled), "names")
    changed = names.where("spelling <> conformed")

    def renamed(rows: DataFrame, column: str, attribute: str) -> DataFrame:
        new = changed.where(F.col("attribute") == attribute).selectExpr(f"spelling AS {column}", "conformed AS _new")
        return rows.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")

    places = renamed(locations, "borough", "borough")
    for street in _STREETS:
        places = renamed(places, street, "street")
    places, places_path = warehouse.stage(places.selectExpr("location_id AS _old", f"{key_sql('location', *LOCATION_FIELDS)} AS location_id", *LOCATION_FIELDS), "places")
    causes = renamed(factors, "factor_description", "factor").selectExpr(
        "factor_id AS _old", f"{key_sql('factor', 'factor_description', 'factor_position')} AS factor_id", "factor_description", "factor_position"
    )
    causes, causes_path = warehouse.stage(causes, "causes")
    old_types = changed.where("attribute = 'vehicle_type'").selectExpr("spelling AS vehicle_type")
    if not (
        places.where("_old <> location_id").isEmpty()
        and causes.where("_old <> factor_id").isEmpty()
        and vehicles.join(old_types, "vehicle_type", "left_semi").isEmpty()
    ):
        moved = fact
        for column, rows, key in [("location_id", places, "location_id"), ("contributing_factor_id", causes, "factor_id")]:
            ids = rows.where(f"_old <> {key}").selectExpr(f"_old AS {column}", f"{key} AS _new")
            moved = moved.join(ids, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
        warehouse.replace(
            {
                "fact_incidents": moved,
                "dim_location": places.drop("_old").distinct(),
                "dim_vehicle": renamed(vehicles, "vehicle_type", "vehicle_type"),
                "dim_contributing_factor": causes.drop("_old").distinct(),
            }
        )
    refresh_views(warehouse)
    warehouse.release(places_path)
    warehouse.release(causes_path)
    return names.where("occurrences > 0")


# Reference SQL (DuckDB) -----------------------------------------------------------------

CONFORMED_NAMES_SQL = rf"""
WITH {INCIDENTS_CTE},
s AS (SELECT 'borough' AS attribute, borough AS spelling FROM inc
      UNION ALL SELECT 'street', unnest([on_street_name, cross_street_name, off_street_name]) FROM inc
      UNION ALL SELECT 'vehicle_type', unnest(vehicle_types) FROM inc
      UNION ALL SELECT 'factor', unnest(contributing_factors) FROM inc),
c AS (SELECT attribute, spelling, count(*) AS occurrences,
             coalesce(nullif(trim(regexp_replace(nfc_normalize(spelling), '[\x20\x09-\x0D]+', ' ', 'g'), ' '), ''), '{UNKNOWN}') AS clean
      FROM s GROUP BY ALL),
n AS (SELECT attribute, clean, sum(occurrences) AS n FROM c GROUP BY ALL),
b AS (SELECT attribute, upper(clean) AS variant, clean AS conformed FROM n
      QUALIFY row_number() OVER (PARTITION BY attribute, upper(clean) ORDER BY n DESC, clean) = 1)
SELECT attribute, spelling, conformed, occurrences FROM c JOIN b USING (attribute) WHERE upper(clean) = variant
"""
