"""SQL fragments shared by the reference SQL of the queries."""

# Loyalty class of an LTV value, as SQL; ``{v}`` stands for the value expression.
TIER_CASE = (
    "CASE WHEN {v} >= 90000000 THEN 'SS' WHEN {v} >= 60000000 THEN 'S' "
    "WHEN {v} >= 30000000 THEN 'F' WHEN {v} >= 15000000 THEN 'E' "
    "WHEN {v} >= 5000000 THEN 'C' WHEN {v} >= 1000000 THEN 'B' ELSE 'A' END"
)


def tier_case(value: str) -> str:
    return TIER_CASE.format(v=value)
