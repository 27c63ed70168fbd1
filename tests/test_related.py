"""Resources linked together, and meanings chosen by context, against plain versions on small made-up graphs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from lexigraph.operators.related import related_resources


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_related_resources_equal_a_plain_count(spark, min_shared):
    draw = random.Random(min_shared)
    links = {(f"p{draw.randrange(25)}", f"t{draw.randrange(18)}") for _ in range(140)}
    links |= {(page, f"t{i}") for i in range(18) for page in ("list", "index")}  # pages that link everything
    of = defaultdict(set)
    for page, target in links:
        of[target].add(page)
    near = defaultdict(list)
    for a, b in combinations(sorted(of), 2):
        shared = len(of[a] & of[b])
        if shared >= min_shared:
            for x, y in ((a, b), (b, a)):
                near[x].append((-shared / len(of[a] | of[b]), y, shared))
    want = {(x, y, k + 1, shared, -r) for x, found in near.items() for k, (r, y, shared) in enumerate(sorted(found)[:4])}
    table = spark.createDataFrame(sorted(links), "page string, target string")
    assert {tuple(r) for r in related_resources(table, 4, min_shared).collect()} == want
    assert related_resources(table.limit(0)).count() == 0
