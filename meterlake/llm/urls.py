"""Column expressions for parsing, normalizing and resolving URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.expressions import bind_once, lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Host and path are both empty if the URL is null or has no ``://``.
    """
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the URL without its scheme name and fragment, or null if it has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"),
        F.nullif(extract_host(url), F.lit("")),
        path,
        _extract_url_part(url, 3),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    padded_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.split(F.substr(padded_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def resolve_link(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to a normalized URL, or null if the result has no host."""
    site_root = F.concat(F.lit("://"), extract_host(base))
    base_dir = F.concat(
        F.regexp_replace(extract_path(base), r"/[^/]*\z", ""), F.lit("/")
    )
    target = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site_root, link))
        .when(link.startswith("?"), F.concat(site_root, extract_path(base), link))
        .when(link.rlike(r"^(#|\z)"), base)
        .otherwise(F.concat(site_root, base_dir, link))
    )

    def normalize_target(url: Column) -> Column:
        host = F.nullif(extract_host(url), F.lit(""))
        return F.concat(
            F.lit("://"),
            host,
            _remove_dot_segments(extract_path(url)),
            _extract_url_part(url, 3),
        )

    return bind_once(target, normalize_target)
