"""Request bodies are JSON only as a whole."""

import pytest

from encore.functions.json_body import body_state
from encore.session import prepare


# Made-up bodies, some damaged on purpose.
@pytest.mark.parametrize(
    "body, state",
    [
        ('{"scheduleId":"a"}', "ok"),
        (' {"scheduleId":"a"} ', "ok"),
        ('{"scheduleId":"a","scheduleId":" b "}', "ok"),
        ('{"scheduleId":"a"} x', "invalid_json"),
        ('{"scheduleId":"a"}{}', "invalid_json"),
        ('{"scheduleId":"a"},{}', "invalid_json"),
        ('{"scheduleId":"a"},"c":1', "invalid_json"),
        ("{", "invalid_json"),
        ("", "invalid_json"),
        (None, "invalid_json"),
        ("3", "invalid_body"),
        ('{"scheduleId":3}', "invalid_body"),
    ],
)
def test_state(spark, body, state):
    rows = prepare(spark).createDataFrame([(body,)], "body string")
    assert rows.select(body_state("body", "scheduleId")).first()[0] == state
