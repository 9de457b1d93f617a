"""Experiment configuration: intents, models and request routing rules.

The configuration is a few dozen hand-written values, held as Python objects and compiled into
column expressions so that lookups need no join. Loading from a table enforces a row limit.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from intentscope.functions.labels import FALLBACK_LABEL
from intentscope.functions.values import literal

GENERATION_STAGE = "gen_dataset"
VERIFICATION_STAGE = "verify_dataset"
GENERATION_TIMEOUT_SEC = 90
CLASSIFICATION_TIMEOUT_SEC = 60
SENTENCES_PER_REQUEST = 5
SAMPLING_PARAMETERS = ("temperature", "top_p", "frequency_penalty", "presence_penalty")

MAX_CONFIG_ROWS = 10_000


def _collect_config_rows(df: DataFrame, entity_name: str) -> list[Row]:
    rows = df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"an experiment takes at most {MAX_CONFIG_ROWS} {entity_name}")
    return rows


@dataclass(frozen=True)
class Taxonomy:
    """The intents that models choose from, as ``{code: name}``. Must include the fallback label."""

    names: Mapping[str, str]

    def __post_init__(self) -> None:
        if not all(code.isascii() and code.isdigit() for code in self.names):
            raise ValueError("intent codes must be whole numbers")
        if len(self.codes) != len(self.names):
            raise ValueError("intent names must be unique")
        if FALLBACK_LABEL not in self.codes:
            raise ValueError(
                f"the taxonomy needs the catch-all intent {FALLBACK_LABEL!r}"
            )

    @classmethod
    def from_table(cls, intents: DataFrame) -> Taxonomy:
        return cls(
            {row.code: row.intent for row in _collect_config_rows(intents, "intents")}
        )

    @property
    def codes(self) -> dict[str, str]:
        """The ``{name: code}`` mapping, sorted numerically by code."""
        return {self.names[code]: code for code in sorted(self.names, key=int)}

    @property
    def highest_code(self) -> int:
        return max(map(int, self.names))

    def entries(self) -> Column:
        """Return all intents as an array of ``(code, intent)`` structs."""
        entries = [{"code": code, "intent": name} for name, code in self.codes.items()]
        return literal(entries, "array<struct<code:string, intent:string>>")

    def has(self, label: Column) -> Column:
        return label.isin(*self.codes)

    def code_of(self, label: Column) -> Column:
        """Look up a label's code by exact match, returning null for unknown labels."""
        return try_element_at(literal(self.codes, "map<string,string>"), label)

    def filing_code(self, label: Column) -> Column:
        """Look up a label's code, defaulting to the code of the fallback label."""
        return coalesce(self.code_of(label), lit(self.codes[FALLBACK_LABEL]))

    def name_of(self, code: Column) -> Column:
        """Look up a code's intent name by exact match, defaulting to the fallback label."""
        names = literal(dict(self.names), "map<string,string>")
        return coalesce(try_element_at(names, code), lit(FALLBACK_LABEL))


@dataclass(frozen=True)
class ModelList:
    """The models under comparison, as ``{name: sort position in reports}``."""

    order: Mapping[str, int]

    @classmethod
    def of(cls, names: Iterable[str]) -> ModelList:
        return cls({name: index for index, name in enumerate(dict.fromkeys(names))})

    @classmethod
    def from_table(cls, models: DataFrame) -> ModelList:
        return cls(
            {row.model: row.model_ord for row in _collect_config_rows(models, "models")}
        )

    @property
    def names(self) -> list[str]:
        return sorted(self.order, key=self.order.__getitem__)

    def entries(self) -> Column:
        """Return all models as an array of ``(model, model_ord)`` structs."""
        entries = [
            {"model": name, "model_ord": self.order[name]} for name in self.names
        ]
        return literal(entries, "array<struct<model:string, model_ord:bigint>>")

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to the configured models, allowing predicate pushdown, and add ``model_ord``."""
        model = col("model")
        model_order = literal(dict(self.order), "map<string,bigint>")
        filtered_df = df.filter(model.isin(self.names))
        return filtered_df.withColumn("model_ord", try_element_at(model_order, model))


@dataclass(frozen=True)
class Route:
    """A rule that routes matching requests to a serving model with a prompt template.

    A request matches if its ``stage`` or ``model`` equals (``is``) or contains (``contains``)
    ``match_value``. If several rules match, the lowest ``rule_ord`` takes precedence.
    """

    rule_ord: int
    input_name: str
    comparison: str
    match_value: str
    served_model: str
    template_name: str
    template: str
    params: Mapping[str, float | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.input_name not in ("stage", "model"):
            raise ValueError(
                f"a route tests 'stage' or 'model', not {self.input_name!r}"
            )
        if self.comparison not in ("is", "contains"):
            raise ValueError(
                f"a route compares by 'is' or 'contains', not {self.comparison!r}"
            )
        if unknown := set(self.params) - set(SAMPLING_PARAMETERS):
            raise ValueError(f"unknown sampling parameters: {sorted(unknown)}")

    def matches(self) -> Column:
        value = col(self.input_name)
        if self.comparison == "is":
            return value == self.match_value
        return value.contains(self.match_value)


# Forwards every request unchanged, for services that handle model selection and prompting.
PASS_THROUGH = Route(
    0, "stage", "contains", "", served_model="", template_name="", template=""
)


def routes_from_table(routes: DataFrame) -> list[Route]:
    rules = (
        row.asDict(recursive=True) for row in _collect_config_rows(routes, "routes")
    )
    return [Route(**{**rule, "params": rule["params"] or {}}) for rule in rules]


@dataclass(frozen=True)
class Experiment:
    """Experiment settings used by the CLI."""

    taxonomy: Taxonomy
    models: ModelList
    run_label: str
    sentence_count: int = SENTENCES_PER_REQUEST
    routes: Sequence[Route] = (PASS_THROUGH,)

    @classmethod
    def from_json(cls, text: str) -> Experiment:
        """Read a settings file like ``examples/experiment.json``. Routes are optional."""
        settings = json.loads(text)
        routes = [
            Route(
                rule_ord=index,
                template=settings["TEMPLATES"][rule["template_name"]],
                **rule,
            )
            for index, rule in enumerate(settings.get("ROUTES", []))
        ]
        return cls(
            taxonomy=Taxonomy(settings["INTENT_MAP"]),
            models=ModelList.of(settings["MODELS"]),
            run_label=str(settings["TEMP"]),
            sentence_count=int(settings.get("GENERATE_COUNT", SENTENCES_PER_REQUEST)),
            routes=routes or [PASS_THROUGH],
        )
