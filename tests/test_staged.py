import pytest

from sluice.plans import staged
from tests.oracle import assert_same

CASES = [
    ("first_line", staged.first_line, staged.FIRST_LINE_SQL),
    ("drop_header_by_value", staged.drop_header_by_value, staged.DROP_HEADER_BY_VALUE_SQL),
    ("drop_header_by_position", staged.drop_header_by_position, staged.DROP_HEADER_BY_POSITION_SQL),
    ("distinct_lines", staged.distinct_lines, staged.DISTINCT_LINES_SQL),
    ("stable_distinct_lines", staged.stable_distinct_lines, staged.STABLE_DISTINCT_LINES_SQL),
    ("sort_lines", staged.sort_lines, staged.SORT_LINES_SQL),
    ("sort_by_field", staged.sort_by_field, staged.SORT_BY_FIELD_SQL),
    ("union_all", staged.union_all, staged.UNION_ALL_SQL),
    ("key_by_first_token", staged.key_by_first_token, staged.KEY_BY_FIRST_TOKEN_SQL),
    ("tokenize", staged.tokenize, staged.TOKENIZE_SQL),
    ("duplicate_lines", staged.duplicate_lines, staged.DUPLICATE_LINES_SQL),
    ("shared_lines", staged.shared_lines, staged.SHARED_LINES_SQL),
    ("files_by_header", staged.files_by_header, staged.FILES_BY_HEADER_SQL),
    ("listing_reconcile", staged.listing_reconcile, staged.LISTING_RECONCILE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)
