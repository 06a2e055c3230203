"""The measure catalog: available measures with their menu labels, menu order and mart column names."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from shirepulse.errors import UnknownMeasureError

# The standard measures in mart order: category -> (measure id, mart column, menu label).
_STANDARD_MEASURES = {
    "Disability": [
        ("DISABILITY", "disability_pct", "Any Disability"),
        ("COGNITION", "cognitive_disability_pct", "Cognitive Disability"),
        ("HEARING", "hearing_disability_pct", "Hearing Disability"),
        (
            "INDEPLIVE",
            "independent_living_disability_pct",
            "Independent Living Disability",
        ),
        ("MOBILITY", "mobility_disability_pct", "Mobility Disability"),
        ("SELFCARE", "selfcare_disability_pct", "Self-care Disability"),
        ("VISION", "vision_disability_pct", "Vision Disability"),
    ],
    "Health Outcomes": [
        ("ARTHRITIS", "arthritis_pct", "Arthritis"),
        ("BPHIGH", "high_blood_pressure_pct", "High Blood Pressure"),
        ("CANCER", "cancer_pct", "Cancer (non-skin / melanoma)"),
        ("CASTHMA", "asthma_pct", "Current Asthma"),
        ("CHD", "coronary_heart_disease_pct", "Coronary Heart Disease"),
        ("COPD", "copd_pct", "COPD"),
        ("DEPRESSION", "depression_pct", "Depression"),
        ("DIABETES", "diabetes_pct", "Diabetes"),
        ("HIGHCHOL", "high_cholesterol_pct", "High Cholesterol"),
        ("OBESITY", "obesity_pct", "Obesity"),
        ("STROKE", "stroke_pct", "Stroke"),
        ("TEETHLOST", "all_teeth_lost_pct", "All Teeth Lost"),
    ],
    "Health Risk Behaviors": [
        ("BINGE", "binge_drinking_pct", "Binge Drinking"),
        ("CSMOKING", "current_smoking_pct", "Current Cigarette Smoking"),
        ("LPA", "physical_inactivity_pct", "Physical Inactivity"),
        ("SLEEP", "short_sleep_pct", "Short Sleep Duration"),
    ],
    "Health Status": [
        ("GHLTH", "poor_general_health_pct", "Poor General Health"),
        ("MHLTH", "frequent_mental_distress_pct", "Frequent Mental Distress"),
        ("PHLTH", "frequent_physical_distress_pct", "Frequent Physical Distress"),
    ],
    "Health-Related Social Needs": [
        ("EMOTIONSPT", "lack_social_support_pct", "Lack of Social / Emotional Support"),
        ("FOODINSECU", "food_insecurity_pct", "Food Insecurity"),
        ("FOODSTAMP", "food_stamps_pct", "Food Stamps"),
        ("HOUSINSECU", "housing_insecurity_pct", "Housing Insecurity"),
        ("LACKTRPT", "transportation_barriers_pct", "Transportation Barriers"),
        ("LONELINESS", "loneliness_pct", "Loneliness"),
        ("SHUTUTILITY", "utility_threat_pct", "Utility Services Threat"),
    ],
    "Prevention": [
        ("ACCESS2", "uninsured_pct", "No Health Insurance"),
        ("BPMED", "bp_medication_pct", "High BP Medication"),
        ("CHECKUP", "annual_checkup_pct", "Annual Checkup"),
        ("CHOLSCREEN", "cholesterol_screening_pct", "Cholesterol Screening"),
        ("COLON_SCREEN", "colorectal_screening_pct", "Colorectal Cancer Screening"),
        ("DENTAL", "dental_visit_pct", "Dental Visit"),
        ("MAMMOUSE", "mammography_pct", "Mammography Use"),
    ],
}
# The order in which the menu lists the standard categories.
_STANDARD_MENU = [
    "Health Outcomes",
    "Health Risk Behaviors",
    "Health Status",
    "Disability",
    "Health-Related Social Needs",
    "Prevention",
]


class Measure(NamedTuple):
    """A catalog entry. ``category_pos`` and ``label_pos`` define its sort order in the menu."""

    measureid: str
    category: str
    display_label: str
    mart_column: str
    category_pos: int
    label_pos: int


@dataclass(frozen=True)
class Catalog:
    """A collection of measures, in mart column order."""

    measures: tuple[Measure, ...]

    @classmethod
    def standard(cls) -> Self:
        """Build the catalog of the 40 measures in the county health release."""
        return cls(
            tuple(
                Measure(
                    measureid,
                    category,
                    label,
                    column,
                    _STANDARD_MENU.index(category) + 1,
                    position,
                )
                for category, entries in _STANDARD_MEASURES.items()
                for position, (measureid, column, label) in enumerate(entries, 1)
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Build a catalog from a DataFrame with the fields of ``Measure`` plus ``mart_pos``."""
        rows = df.select("mart_pos", *Measure._fields).collect()
        return cls(tuple(Measure(*row[1:]) for row in sorted(rows)))

    def __iter__(self) -> Iterator[Measure]:
        return iter(self.measures)

    @property
    def ids(self) -> list[str]:
        """The measure ids, in mart order."""
        return [measure.measureid for measure in self]

    @property
    def mart_columns(self) -> list[str]:
        """The mart's measure columns, in order."""
        return [measure.mart_column for measure in self]

    @property
    def menu(self) -> list[Measure]:
        """The measures in menu order."""
        return sorted(
            self,
            key=lambda measure: (
                measure.category_pos,
                measure.label_pos,
                measure.measureid,
            ),
        )

    @property
    def categories(self) -> list[str]:
        """The categories in menu order."""
        return list(dict.fromkeys(measure.category for measure in self.menu))

    def resolve(self, category: str, label: str) -> str:
        """Look up the measure id for a category and display label."""
        for measure in self:
            if (measure.category, measure.display_label) == (category, label):
                return measure.measureid
        raise UnknownMeasureError(
            f"The catalog has no measure {label!r} in category {category!r}."
        )
