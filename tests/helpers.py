from collections import Counter


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def bag(rows):
    """Rows as a multiset of normalized tuples."""
    return Counter(tuple(norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def assert_same_rows(actual, expected):
    a, e = bag(actual), bag(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
