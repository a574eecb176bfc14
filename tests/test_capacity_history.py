"""Capacity reports against their SQL, and record histories against plain Python."""

import pytest
from spotflow.plans import records as P


def test_record_history(spark, sf001, fresh_output):
    states = {}
    for r in P.parse_record_files(spark, sf001).collect():
        if r.patient_id is not None:
            key = (r.patient_id, r.modification_time)
            states[key] = max(states.get(key, ("", 0)), (r.path, r.record_no, r), key=lambda x: x[:2])
    want, before = [], {}
    for (patient, at), (path, number, r) in sorted(states.items(), key=lambda x: x[0]):
        content = (r.name, r.plan, r.labs or [], r.claims or [])
        if before.get(patient) != content:
            if patient in before:
                want[-1][2] = at
            want.append([patient, at, None, path, number, r.name])
        before[patient] = content
    for _ in range(2):  # the second load brings nothing new
        got = P.patient_record_history(spark, sf001).collect()
        assert sorted([list(r)[:6] for r in got], key=lambda r: r[:2]) == want
    assert any(row[2] for row in want)
