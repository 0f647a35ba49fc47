"""Reports on the incident topic that need its messages as the warehouse loads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.plans.loading import TOPIC_ORDER, classify_messages, first_messages, topic_incidents_cte
from crashstar.plans.warehouse import Warehouse
from crashstar.schemas import INCIDENT_FIELDS

_IDS = ["incident_id", "location_id", "vehicle_type_id", "cont_factors_id"]
#: What a report says, apart from the ids that the producer draws anew for each message.
REPORT_FIELDS = [f for f in INCIDENT_FIELDS if f not in _IDS]


def resent_incidents(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Incidents that repeat an earlier one's report under another id, with the id and time of the original.

    The earliest message of equal reports is the original. Reports are compared by
    digest, and originals are found by a partial aggregate, so a report that was
    sent very often isn't gathered in one task.
    """
    report = f"sha2(to_json(struct({', '.join(f'`{f}`' for f in REPORT_FIELDS)}), map('ignoreNullFields', 'false')), 256)"
    place = [f"`{c}`" for c in TOPIC_ORDER]
    sent, _ = warehouse.stage(
        first_messages(classify_messages(messages)).selectExpr("incident_id", *place, f"{report} AS report"), "sent-reports"
    )
    originals = sent.groupBy("report").agg(
        F.expr(f"min(struct({', '.join(place)}, incident_id)) AS original"), F.count("*").alias("times")
    )
    return sent.join(originals.where("times > 1"), "report").where("incident_id <> original.incident_id").selectExpr(
        "incident_id", "original.incident_id AS original_incident_id", "arrival AS sent_at", "original.arrival AS original_sent_at"
    )


# Reference SQL (DuckDB) -----------------------------------------------------------------

RESENT_INCIDENTS_SQL = f"""
WITH {topic_incidents_cte()},
o AS (SELECT incident_id, arrival AS sent_at, first_value(incident_id) OVER w AS original_incident_id, first_value(arrival) OVER w AS original_sent_at
      FROM firsts WINDOW w AS (PARTITION BY {", ".join(f'"{f}"' for f in REPORT_FIELDS)} ORDER BY arrival, "partition", "offset"))
SELECT incident_id, original_incident_id, sent_at, original_sent_at FROM o WHERE incident_id <> original_incident_id
"""
