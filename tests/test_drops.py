import re
from collections import Counter

import pandas as pd

from sluice.plans.drops import redelivery_changes


def test_changes_match_plain_counting(spark, sf001, odd):
    for folder in (sf001, odd):
        held = {}
        for r in pd.read_parquet(f"{folder}/dropped_files.parquet").itertuples():
            if r.name is None or pd.isna(r.sweep):
                continue
            lines = re.sub("\r\n?", "\n", r.content or "").split("\n")
            lines = lines[:-1] if lines[-1] == "" else lines
            key = re.sub(r"(?i)\.gz\Z", "", r.name)
            held.setdefault(key, {}).setdefault(int(r.sweep), Counter()).update(lines)
        want = set()
        for file, sweeps in held.items():
            order = sorted(sweeps)
            for before, now in zip(order, order[1:]):
                for line in sweeps[before] | sweeps[now]:
                    change = sweeps[now][line] - sweeps[before][line]
                    if change:
                        want.add((file, now, before, line, change))
        got = [tuple(r) for r in redelivery_changes(spark, folder).select(
            "file", "sweep", "previous_sweep", "line", "change").collect()
            if r.file is not None and r.sweep is not None]
        assert len(got) == len(set(got)) and set(got) == want and want
