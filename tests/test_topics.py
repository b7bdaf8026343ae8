"""What published messages hold, field by field."""

import json
import math

from podium.plans.statistics import group_stats_extended
from podium.plans.topics import encode_stats_extended, table_to_topic
from podium.schema import EXTENDED_STATS_FIELDS, FACT_COLUMNS, GROUP_KEYS
from podium.sources.tables import read_table
from tests.conftest import same_rows


def _known(value):
    """A field as JSON holds it: NaN as text, times as ISO text in UTC."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value.strftime("%Y-%m-%dT%H:%M:%S") if hasattr(value, "strftime") else value


def test_extended_statistics_messages_hold_every_field(spark, odd_tables):
    rows = [r.asDict() for r in group_stats_extended(spark, odd_tables).collect()]
    want = {}
    for r in rows:
        group = tuple(r[k] for k in GROUP_KEYS)
        want[group] = (None if None in group else "|".join(group), {k: _known(v) for k, v in r.items() if v is not None})
    messages = encode_stats_extended(spark, odd_tables).collect()
    assert len(messages) == len(want)
    for m in messages:
        value = json.loads(m.value)
        key, fields = want[tuple(value.get(k) for k in GROUP_KEYS)]
        assert m.key == key and list(value) == [f for f in EXTENDED_STATS_FIELDS if f in fields]
        for name, v in fields.items():
            if name == "timestamp":
                assert value[name].startswith(v)
            elif isinstance(v, float):
                assert math.isclose(value[name], v, rel_tol=1e-6)
            else:
                assert value[name] == v


def test_a_published_table_reads_back_row_by_row(spark, odd_tables):
    sent = [(r.key.decode(), json.loads(r.value.decode())) for r in table_to_topic(spark, odd_tables).collect()]
    assert all(key == str(v["result_id"]) for key, v in sent)
    facts = read_table(spark, odd_tables, "athlete_event_results").select(*FACT_COLUMNS)
    same_rows([tuple(v.get(c) for c in FACT_COLUMNS) for _, v in sent], facts.collect())
