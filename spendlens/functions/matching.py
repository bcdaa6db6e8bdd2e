"""Expressions that evaluate many filters against a description in a single pass.

A prefilter searches the text for all filters' keywords at once, and only filters with a keyword hit
are evaluated. Per-row cost therefore scales with the number of candidate filters rather than the
total. Each function returns an array with one element per selected filter.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, expr, sort_array

from spendlens.functions import patterns
from spendlens.functions.rules import MATCH_NOTHING, Rule, TagFilter
from spendlens.functions.sql_text import quote_text, switch

# Shorter keywords are not selective enough to justify the cost of prefiltering.
_MIN_KEYWORD_LENGTH = 3

RuleOutcome = Callable[[Rule], str]


def evaluate_candidate_filters(
    filters: Sequence[TagFilter], to_sql: RuleOutcome = Rule.sql
) -> Column:
    """Return ``(filter_id, old_rule, new_rule)`` for each filter whose wide pattern matches.

    ``to_sql`` maps a rule to the SQL expression to report, by default its boolean result.
    """
    sql_by_id = {
        f.filter_id: _if_matched_sql(f.wide, _result_struct_sql(f, to_sql))
        for f in filters
    }
    candidates_sql = _keyword_prefilter_sql(
        {f.filter_id: f.wide.keywords() for f in filters}
    )
    return _evaluate(candidates_sql, sql_by_id, _placeholder_result_sql(to_sql))


def evaluate_all_filters(filters: Sequence[TagFilter]) -> Column:
    """Return ``(filter_id, old_rule, new_rule, wide)`` for at least all filters with a rule match.

    The wide pattern is not applied as a filter; it is reported so that its coverage can be checked.
    """
    sql_by_id = {
        f.filter_id: _result_struct_sql(f, Rule.sql, with_wide=True) for f in filters
    }
    candidates_sql = _keyword_prefilter_sql(
        {
            f.filter_id: patterns.union_keywords([f.old.keywords(), f.new.keywords()])
            for f in filters
        }
    )
    return _evaluate(
        candidates_sql, sql_by_id, _placeholder_result_sql(Rule.sql, with_wide=True)
    )


def evaluate_filter_by_id(
    filters: Sequence[TagFilter], id_col: str = "filter_id"
) -> Column:
    """Return ``(filter_id, old_rule, new_rule)`` for the filter in ``id_col``, if it exists."""
    sql_by_id = {
        f.filter_id: f"IF(_id = {quote_text(f.filter_id)}, {_result_struct_sql(f, Rule.sql)}, NULL)"
        for f in filters
    }
    return _evaluate(f"array({id_col})", sql_by_id, _placeholder_result_sql(Rule.sql))


def matching_rule_names(rules: Mapping[str, Rule]) -> Column:
    """Return the names of the rules that match a row, in ascending order."""
    sql_by_name = {name: _if_matched_sql(rule, "_id") for name, rule in rules.items()}
    candidates_sql = _keyword_prefilter_sql(
        {name: rule.keywords() for name, rule in rules.items()}
    )
    return sort_array(_evaluate(candidates_sql, sql_by_name, "''"))


def _if_matched_sql(rule: Rule, value_sql: str) -> str:
    return f"IF({rule.quickened().sql()}, {value_sql}, NULL)"


def _result_struct_sql(
    tag_filter: TagFilter, to_sql: RuleOutcome, with_wide: bool = False
) -> str:
    fields = {
        "filter_id": quote_text(tag_filter.filter_id),
        "old_rule": to_sql(tag_filter.old.quickened()),
        "new_rule": to_sql(tag_filter.new.quickened()),
    }
    if with_wide:
        fields["wide"] = tag_filter.wide.quickened().sql()
    fields_sql = ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    return f"named_struct({fields_sql})"


def _placeholder_result_sql(to_sql: RuleOutcome, with_wide: bool = False) -> str:
    return _result_struct_sql(
        TagFilter("", MATCH_NOTHING, MATCH_NOTHING, MATCH_NOTHING), to_sql, with_wide
    )


def _evaluate(
    ids_sql: str, sql_by_id: Mapping[str, str], placeholder_sql: str
) -> Column:
    """Evaluate the SQL for each id in ``ids_sql`` and return the non-null results.

    If ``sql_by_id`` is empty, ``placeholder_sql`` determines the array's element type.
    """
    if not sql_by_id:
        return expr(f"array_repeat({placeholder_sql}, 0)")
    return array_compact(
        expr(f"transform({ids_sql}, _id -> {switch('_id', sql_by_id)})")
    )


def _keyword_prefilter_sql(keywords_by_id: Mapping[str, frozenset[str]]) -> str:
    """Build SQL for the distinct ids that pass the keyword prefilter on ``description``."""
    unfiltered_ids: list[str] = []
    ids_by_keyword: dict[str, set[str]] = defaultdict(set)
    for filter_id, words in keywords_by_id.items():
        if min(map(len, words)) < _MIN_KEYWORD_LENGTH:
            unfiltered_ids.append(filter_id)
        else:
            for word in words:
                ids_by_keyword[word].add(filter_id)
    if not ids_by_keyword:
        return _string_array_sql(unfiltered_ids)
    # The regex captures only the longest keyword at each position, so include its prefixes' ids.
    branches = {
        word: _string_array_sql(
            [
                id_
                for end in range(len(word) + 1)
                for id_ in ids_by_keyword.get(word[:end], ())
            ]
        )
        for word in ids_by_keyword
    }
    regex_literal = quote_text(patterns.build_keyword_regex(ids_by_keyword))
    hits_sql = f"regexp_extract_all(coalesce(description, ''), {regex_literal}, 1)"
    ids_sql = f"array_distinct(flatten(transform({hits_sql}, _word -> {switch('_word', branches)})))"
    return (
        f"concat({ids_sql}, {_string_array_sql(unfiltered_ids)})"
        if unfiltered_ids
        else ids_sql
    )


def _string_array_sql(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(quote_text, sorted(values)))}) AS array<string>)"
