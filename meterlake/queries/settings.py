"""Parse and format saved query settings, given as strings such as ``year=2016``."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from types import UnionType
from typing import NamedTuple, get_args


class Month(NamedTuple):
    """A calendar month, parsed from a ``YYYY-MM`` string such as ``2017-03``."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        first_day = date.fromisoformat(f"{text}-01")
        return cls(first_day.year, first_day.month)


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Month: Month.parse,
    Sequence[str]: lambda text: tuple(item for item in text.split(",") if item),
}


def get_query_settings(query: Callable) -> dict[str, inspect.Parameter]:
    """Return a query's keyword-only parameters, with their types and defaults."""
    parameters = inspect.signature(query).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def format_default_settings(query: Callable) -> list[str]:
    """Format a query's defaults as the ``name=value`` strings that `parse_settings` accepts."""
    return [
        f"{name}={_format_value(setting.default)}"
        for name, setting in get_query_settings(query).items()
    ]


def _format_value(value: object) -> str:
    if isinstance(value, tuple):
        return ",".join(value)
    return "" if value is None else str(value)


def _parse_value(value_type: type, text: str) -> object:
    if isinstance(value_type, UnionType):
        return _parse_value(get_args(value_type)[0], text) if text else None
    return _PARSERS[value_type](text)


def parse_settings(query: Callable, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for a query.

    Lists are comma-separated, and an empty value sets an optional setting to ``None``.
    """
    parameters, kwargs = get_query_settings(query), {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if name not in parameters or not separator:
            choices = ", ".join(f"{name}=..." for name in parameters) or "no settings"
            raise ValueError(f"{query.__name__} takes {choices}, not {assignment!r}")
        try:
            kwargs[name] = _parse_value(parameters[name].annotation, text)
        except ValueError as error:
            raise ValueError(f"{text!r} is not a valid {name}") from error
    return kwargs
