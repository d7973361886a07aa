"""DuckDB equivalents of this package's string parsers, used to build reference queries for tests."""


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    value = trim_whitespace(text)
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN try_cast({value} AS {data_type}) END"


def _null_if_year_zero(text: str, value: str) -> str:
    return (
        f"CASE WHEN NOT starts_with({trim_whitespace(text)}, '0000') THEN {value} END"
    )


def parse_date(text: str) -> str:
    return _null_if_year_zero(
        text, _cast_if_matches(text, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "DATE")
    )


def time(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return _null_if_year_zero(text, _cast_if_matches(text, pattern, "TIMESTAMP"))


def parse_number(text: str, data_type: str) -> str:
    return _cast_if_matches(
        text, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", data_type
    )


def score(text: str) -> str:
    return _cast_if_matches(text, "[+-]?[0-9]+([.][0-9]+)?", "DECIMAL(9,2)")


def count(text: str) -> str:
    return _cast_if_matches(text, "[+-]?[0-9]{1,9}", "BIGINT")


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"
