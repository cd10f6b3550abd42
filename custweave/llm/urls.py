"""Column expressions for parsing and canonicalizing URLs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

# Captures scheme, host with port, path and query. Userinfo and fragments are ignored.
_URL = r"(?s)^[\s<]*(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://(?:[^/?#]*@)?([^/?#\s>]*))?([^?#\s>]*)(?:\?([^#>]*))?"
_DEFAULT_PORTS = {"http": 80, "https": 443}
# Query parameters that identify the traffic source and never affect page content.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Percent-encodings of unreserved characters (letters, digits and -._~), which are safe to decode.
_UNRESERVED_ESCAPE = r"(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


class UrlParts(NamedTuple):
    """URL components: `scheme`, `host` (including any non-default port) and `path` (including any query string)."""

    scheme: Column
    host: Column
    path: Column


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(after_percent: Column, index: Column) -> Column:
        hex_code = substring(after_percent, 1, 2)
        rest = substr(after_percent, lit(3))
        return (
            when(index == 0, after_percent)
            .when(
                hex_code.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                hex_code.rlike("^[0-9A-Fa-f]{2}"),
                concat(lit("%"), upper(hex_code), rest),
            )
            .otherwise(concat(lit("%"), after_percent))
        )

    return array_join(transform(split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    terminated_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        split(regexp_replace(terminated_path, "^/", ""), "/"), lit(""), resolve_segment
    )


def parse_url_parts(url: Column) -> UrlParts:
    """Parse a URL into parts normalized per RFC 3986, sorting the query and removing tracking parameters.

    Any string parses, although its parts may be empty. Null input produces null parts.
    """
    trimmed = regexp_replace(regexp_replace(url, r"^\s+|\s+$", ""), r"\s", "%20")
    scheme, host, path, query = (
        regexp_extract(trimmed, _URL, group) for group in range(1, 5)
    )
    scheme = lower(scheme)
    redundant_suffix = lit(r"\.?:?$")
    for scheme_name, port in _DEFAULT_PORTS.items():
        redundant_suffix = when(scheme == scheme_name, rf"\.?(:({port})?)?$").otherwise(
            redundant_suffix
        )
    pairs = split(_normalize_percent_encoding(query), "&")
    parameters = F.filter(
        pairs, lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER)
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    path = concat(_remove_dot_segments(_normalize_percent_encoding(path)), query)
    return UrlParts(scheme, regexp_replace(lower(host), redundant_suffix, ""), path)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host."""
    scheme, host, path = parse_url_parts(url)
    return concat(scheme, lit("://"), nullif(host, lit("")), path)
