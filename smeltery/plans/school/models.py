"""Definitions of the thirteen warehouse models: their grain, dependencies and build order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.school import intermediate, marts, staging
from smeltery.sources.layouts import DatePartitioning, IdRangePartitioning, Layout
from smeltery.sources.raw import read_raw

# Resolves the name of a raw table or model to its DataFrame.
TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """A warehouse model. ``build`` takes the tables named in ``inputs`` and returns one row per ``key``.

    By default, a changed input row affects the model key it contains. If ``reached_through`` maps that input to a
    lookup table and join column, the affected keys come from the matching rows of that table instead.
    ``uses_only`` lists all the columns that ``build`` reads from an input. Changes to other columns are ignored.
    """

    name: str
    key: tuple[str, ...]
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    keeps_rows_of_first_input: bool = False
    reached_through: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    uses_only: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    by_date: DatePartitioning | None = None

    @property
    def layout(self) -> Layout:
        return self.by_date or IdRangePartitioning(self.key[0])

    @property
    def layer(self) -> str:
        return {"stg": "staging", "int": "intermediate"}.get(
            self.name.partition("_")[0], "marts"
        )

    def rows(self, resolve_table: TableResolver) -> DataFrame:
        return self.build(*map(resolve_table, self.inputs))


_RAW_INPUT_MODELS = (
    Model(
        "stg_students", ("student_id",), staging.students, inputs=("student_changes",)
    ),
    Model(
        "stg_submissions",
        ("submission_id",),
        staging.submissions,
        inputs=("submission_changes",),
    ),
    Model("stg_activity", ("activity_id",), staging.activity, inputs=("activity_log",)),
    Model(
        "stg_assessments",
        ("assessment_id",),
        staging.assessments,
        inputs=("assessments",),
    ),
    Model(
        "int_student_classes",
        ("student_id", "class_id"),
        intermediate.student_classes,
        inputs=("enrolments", "classes"),
        reached_through={"classes": ("int_student_classes", "class_id")},
    ),
)
_STUDENT_PERFORMANCE_MODEL = Model(
    "int_student_performance",
    ("submission_id",),
    intermediate.student_performance,
    inputs=(
        "stg_submissions",
        "stg_students",
        "stg_assessments",
        "int_student_classes",
        "programmes",
        "course_content",
    ),
    keeps_rows_of_first_input=True,
    reached_through={
        "stg_students": ("int_student_performance", "student_id"),
        "stg_assessments": ("int_student_performance", "assessment_id"),
        "int_student_classes": ("int_student_performance", "student_id"),
        "programmes": ("int_student_performance", "programme_id"),
        "course_content": ("int_student_performance", "content_id"),
    },
    uses_only={"stg_students": ("student_id", "full_name")},
)
DIMENSIONS = (
    Model(
        "dim_students",
        ("student_id",),
        marts.dim_students,
        inputs=("stg_students", "int_student_classes"),
    ),
    Model(
        "dim_classes",
        ("class_id",),
        marts.dim_classes,
        inputs=("classes", "programmes", "int_student_classes", "stg_students"),
        reached_through={
            "programmes": ("classes", "programme_id"),
            "stg_students": ("int_student_classes", "student_id"),
        },
    ),
    Model(
        "dim_programmes",
        ("programme_id",),
        marts.dim_programmes,
        inputs=("programmes", "classes", "stg_assessments", "course_content"),
        reached_through={
            "classes": ("classes", "class_id"),
            "course_content": ("course_content", "content_id"),
        },
    ),
    Model(
        "dim_content",
        ("content_id",),
        marts.dim_content,
        inputs=("course_content", "programmes"),
        reached_through={"programmes": ("course_content", "programme_id")},
    ),
)
_EVENT_FACTS = (
    Model(
        "fact_student_assessments",
        ("submission_id",),
        marts.fact_student_assessments,
        inputs=(
            "int_student_performance",
            "stg_students",
            "programmes",
            "course_content",
        ),
        keeps_rows_of_first_input=True,
        reached_through={
            "stg_students": ("int_student_performance", "student_id"),
            "programmes": ("int_student_performance", "programme_id"),
            "course_content": ("int_student_performance", "content_id"),
        },
        uses_only={"stg_students": ("student_id",)},
        by_date=DatePartitioning(
            "submitted_at", cluster_by=("student_id",), is_timestamp=True
        ),
    ),
    Model(
        "fact_student_activity",
        ("activity_id",),
        marts.fact_student_activity,
        inputs=("stg_activity", "stg_students", "dim_content"),
        keeps_rows_of_first_input=True,
        reached_through={
            "stg_students": ("stg_activity", "student_id"),
            "dim_content": ("stg_activity", "content_id"),
        },
        uses_only={
            "stg_students": ("student_id",),
            "dim_content": ("content_id", "programme_id"),
        },
        by_date=DatePartitioning("activity_date", cluster_by=("student_id",)),
    ),
)
_PERFORMANCE_FACT = Model(
    "fact_performance_metrics",
    marts.METRICS_KEY,
    marts.fact_performance_metrics,
    inputs=("fact_student_assessments", "fact_student_activity"),
)
FACTS = (*_EVENT_FACTS, _PERFORMANCE_FACT)

# Models in dependency order. Models within a step are independent of each other.
BUILD_STEPS = (
    _RAW_INPUT_MODELS,
    (_STUDENT_PERFORMANCE_MODEL, *DIMENSIONS),
    _EVENT_FACTS,
    (_PERFORMANCE_FACT,),
)
MODELS = {model.name: model for step in BUILD_STEPS for model in step}


def read_raw_tables(spark: SparkSession, data_dir: str) -> TableResolver:
    """Return a resolver that reads raw tables from ``data_dir``."""
    return partial(read_raw, spark, data_dir)


def build_model_plans(resolve_raw: TableResolver) -> TableResolver:
    """Return a resolver of lazy model plans over the raw tables. Nothing is persisted; Spark prunes unused lookups."""

    @cache
    def resolve_table(name: str) -> DataFrame:
        return MODELS[name].rows(resolve_table) if name in MODELS else resolve_raw(name)

    return resolve_table
