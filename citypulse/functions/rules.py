"""Field-extraction rules per sensor type, compiled into column expressions.

The rule table holds ``(tag, field, label, numeric)`` rows: a sensor of type
``tag`` reports ``field`` after the text ``label``. The table is small
configuration (tens of rows per sensor type), so it is read once on the
driver, checked against a size bound, and turned into literal expressions:
every regular expression is a constant compiled once per task, extraction runs
inside whole-stage code generation, and no join or shuffle is needed to apply
the rules to billions of markers.

A rule with a field and no label reads the field from the marker's icon name;
the parking state is the one such field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.values import parking_text_from_icon


# The only field that is read from the marker's icon instead of after a label.
ICON_FIELD = "parking"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\r\n"


@dataclass(frozen=True)
class Rule:
    tag: str
    field: str | None
    label: str | None
    numeric: bool


def label_pattern(label: str) -> str:
    """Java regex capturing the text after the last ``label`` on the first line holding it.

    Lines end at a newline only (flags ``dm``). The search starts at line starts
    alone, so its time grows with the text; the greedy start stays on one line
    and backs off to the last occurrence there. ``[^<]*`` then runs to the next
    ``<`` (across newlines) or the end of the text.
    """
    return "(?dm)^[^\\n]*" + "\\Q" + label.replace("\\E", "\\E\\\\E\\Q") + "\\E([^<]*)"


class RuleSet:
    """Compiled view of an extraction-rule table."""

    def __init__(self, rules: list[Rule]):
        seen: dict[tuple, Rule] = {}
        for rule in rules:
            if rule.tag is None:
                continue
            seen.setdefault((rule.tag, rule.field), rule)
        self.rules = sorted(seen.values(), key=lambda r: (r.tag, r.field or ""))
        self.tags = sorted({r.tag for r in self.rules})

    @classmethod
    def from_df(cls, rules: DataFrame) -> RuleSet:
        rows = rules.select("tag", "field", "label", "numeric").distinct().collect()
        return cls([Rule(r["tag"], r["field"], r["label"], bool(r["numeric"])) for r in rows])

    def fields_of(self, tag: str, numeric_only: bool = False) -> list[str]:
        return sorted({r.field for r in self.rules
                       if r.tag == tag and r.field is not None and (r.numeric or not numeric_only)})

    def numeric_pairs(self) -> list[tuple[str, str]]:
        return [(r.tag, r.field) for r in self.rules if r.numeric and r.field is not None]

    def _tag_lookup(self, tags: Column, per_tag: dict[str, list[str]]) -> Column:
        entries = []
        for tag, names in per_tag.items():
            entries += [F.lit(tag), F.array(*[F.lit(n) for n in names]).cast("array<string>")]
        if not entries:
            return F.array().cast("array<string>")
        return F.coalesce(F.create_map(*entries)[tags], F.array().cast("array<string>"))

    def is_known(self, tags: Column) -> Column:
        """True when ``tags`` is exactly a known sensor type (null is unknown)."""
        return F.coalesce(tags.isin(*self.tags), F.lit(False)) if self.tags else F.lit(False)

    def meant_tag(self, tags: Column) -> Column:
        """The known type that ``tags`` names but for the case of A to Z and blanks around it; null if none or several do."""
        alike: dict[str, list[str]] = {}
        for tag in self.tags:
            alike.setdefault(tag.strip(BLANKS).translate(str.maketrans(UPPER, LOWER)), []).append(tag)
        entries = [F.lit(text) for plain, found in alike.items() if len(found) == 1 for text in (plain, found[0])]
        plain = F.translate(F.btrim(tags, F.lit(BLANKS)), UPPER, LOWER)
        return F.create_map(*entries)[plain] if entries else F.lit(None).cast("string")

    def field_names(self, tags: Column) -> Column:
        """Array of every field name of the row's sensor type."""
        return self._tag_lookup(tags, {t: self.fields_of(t) for t in self.tags})

    def numeric_field_names(self, tags: Column) -> Column:
        """Array of the fields of the row's type that become readings."""
        return self._tag_lookup(tags, {t: self.fields_of(t, True) for t in self.tags})

    def extract(self, tags: Column, text: Column) -> Column:
        """Map field -> captured text for a marker of type ``tags`` with search text ``text``."""
        empty = F.create_map().cast("map<string,string>")
        expr = None
        for tag in self.tags:
            names, values = [], []
            for rule in self.rules:
                if rule.tag != tag or rule.field is None:
                    continue
                if rule.label is None:
                    captured = parking_text_from_icon(text) if rule.field == ICON_FIELD else F.lit(None).cast("string")
                else:
                    pattern = label_pattern(rule.label)
                    captured = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
                names.append(F.lit(rule.field))
                values.append(captured)
            if names:
                value = F.map_filter(F.map_from_arrays(F.array(*names), F.array(*values).cast("array<string>")),
                                     lambda k, v: v.isNotNull())
            else:
                value = empty
            expr = (F.when(tags == F.lit(tag), value) if expr is None
                    else expr.when(tags == F.lit(tag), value))
        return empty if expr is None else expr.otherwise(empty)
