"""Declarative specs of the report layouts.

A layout names the sheet row holding the header, the columns by position,
which columns are amounts, the marker of the stored total row and the display
names in Nepali (as printed in the sheet header) and English.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MONEY = "decimal(20,2)"
PERCENT = "decimal(9,2)"


@dataclass(frozen=True)
class Layout:
    topic: str
    header_row: int
    columns: tuple[str, ...]
    nepali: tuple[str, ...]
    english: tuple[str, ...]
    amounts: dict[str, str]
    total_marker: str
    label_column: str
    yearly: bool
    drop_brackets: bool = False
    text_defaults: dict[str, str] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.amounts)

    def position(self, column: str) -> int:
        """1-based cell position of a column."""
        return self.columns.index(column) + 1

    def nepali_names(self) -> dict[str, str]:
        return dict(zip(self.columns, self.nepali))

    def english_names(self) -> dict[str, str]:
        return dict(zip(self.columns, self.english))


BUDGET_EXPENSE = Layout(
    topic="budget_expense",
    header_row=6,
    columns=(
        "serial", "code", "name",
        "budget_current", "budget_capital", "budget_total",
        "spent_current", "spent_capital", "spent_total", "spent_pct",
        "balance_current", "balance_capital", "balance_total",
    ),
    # Sheet header cells of the monthly report, in column order.
    nepali=(
        "क्र.सं.", "बजेट उपशीर्षक संकेत", "बजेट उपशीर्षक नाम",
        "बजेट चालु", "बजेट पूंजीगत", "बजेट जम्मा",
        "खर्च चालु", "खर्च पूंजीगत", "खर्च जम्मा", "खर्च (%)",
        "मौज्दात चालु", "मौज्दात पूंजीगत", "मौज्दात जम्मा",
    ),
    # English display names of the same columns.
    english=(
        "Row", "Subheading code", "Subheading",
        "Budget, current", "Budget, capital", "Budget",
        "Spent, current", "Spent, capital", "Spent", "Spent of budget (%)",
        "Unspent, current", "Unspent, capital", "Unspent",
    ),
    amounts={
        "budget_current": MONEY, "budget_capital": MONEY, "budget_total": MONEY,
        "spent_current": MONEY, "spent_capital": MONEY, "spent_total": MONEY,
        "spent_pct": PERCENT,
        "balance_current": MONEY, "balance_capital": MONEY, "balance_total": MONEY,
    },
    total_marker="जम्मा",
    label_column="name",
    yearly=False,
)

QUADRIMESTER_EXPENSE = Layout(
    topic="quadrimester_expense",
    header_row=6,
    columns=(
        "serial", "code", "title",
        "first_budget", "first_spent", "second_budget", "second_spent",
        "third_budget", "third_spent",
        "budget_total", "spent_total", "spent_pct", "balance_total",
    ),
    # Sheet header cells of the four-month report; two hold a tab.
    nepali=(
        "क्र.सं.", "खर्च शीर्षक संकेत", "शीर्षक",
        "प्रथम चौमासिक बजेट", "प्रथम चौमासिक खर्च",
        "दोश्रो चौमासिक\tबजेट", "दोश्रो चौमासिक खर्च",
        "तेस्रो चौमासिक\tबजेट", "तेस्रो चौमासिक खर्च",
        "बजेट जम्मा", "खर्च जम्मा", "जम्मा खर्च(%)", "मौज्दात जम्मा",
    ),
    english=(
        "Row", "Expense head code", "Expense head",
        "Budget, months 1-4", "Spent, months 1-4",
        "Budget, months 5-8", "Spent, months 5-8",
        "Budget, months 9-12", "Spent, months 9-12",
        "Budget, whole year", "Spent, whole year", "Spent of budget (%)", "Unspent",
    ),
    amounts={
        "first_budget": MONEY, "first_spent": MONEY, "second_budget": MONEY,
        "second_spent": MONEY, "third_budget": MONEY, "third_spent": MONEY,
        "budget_total": MONEY, "spent_total": MONEY, "spent_pct": PERCENT,
        "balance_total": MONEY,
    },
    total_marker="कुल जम्मा",
    label_column="title",
    yearly=True,
    drop_brackets=True,
    text_defaults={"title": ""},
)

LOCAL_ACTIVITIES = Layout(
    topic="local_activities",
    header_row=5,
    columns=("serial", "activity", "allocation", "spent", "spent_pct", "balance"),
    # Sheet header cells of the activity report; the second has a leading space.
    nepali=("क्र.सं.", " मुख्य कार्यक्रम/मुख्य क्रियाकलाप", "विनियोजन", "खर्च", "खर्च (%)", "मौज्दात"),
    english=("Row", "Activity", "Allocated", "Spent", "Spent of allocation (%)", "Unspent"),
    amounts={"allocation": MONEY, "spent": MONEY, "spent_pct": PERCENT, "balance": MONEY},
    total_marker="कुल जम्मा",
    label_column="activity",
    yearly=True,
    text_defaults={"activity": ""},
)

HEALTH_EMPLOYEES = Layout(
    topic="health_employee_details",
    header_row=5,
    columns=("serial", "post", "level", "institution", "sanctioned", "filled"),
    # What the staff list's header cells mean; only their number is checked.
    nepali=("क्र.सं.", "पद", "तह", "संस्था", "स्वीकृत दरबन्दी", "पदपूर्ति"),
    english=("Row", "Post", "Level", "Institution", "Posts approved", "Posts filled"),
    amounts={"level": "bigint", "sanctioned": "bigint", "filled": "bigint"},
    total_marker="जम्मा",
    label_column="post",
    yearly=True,
)

# Derived activity column and its display names.
CATEGORY_NEPALI = "वर्ग"
CATEGORY_ENGLISH = "Category"

LAYOUTS = {l.topic: l for l in (BUDGET_EXPENSE, QUADRIMESTER_EXPENSE, LOCAL_ACTIVITIES, HEALTH_EMPLOYEES)}
