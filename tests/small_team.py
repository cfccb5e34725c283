"""Synthetic data for five employees and six sales: all valid, and small enough to compute every report by hand."""

from dialtally.schemas import ACTIVITY, PROFILE, SALES

# id, area, calls made, successful calls, name, address, sales amount
EMPLOYEES = [
    (1, "IT", 100, 80, "Alice", "Lindehof, 5, 4133 HB", 90000.0),
    (2, "IT", 50, 45, "Bob", "Kerkstraat, 10, 1234 AB", 60000.0),
    (3, "Marketing", 60, 30, "Carol", "Marktplein, 3, 5678 CD", 45000.0),
    (4, "Games", 40, 35, "Dave", "Schoollaan, 7, 9012 EF", 30000.0),
    (5, "IT", 70, 55, "Eve", "Dorpsweg, 2, 3456 GH", 75000.0),
]

# caller, country, product, quantity
ORDERS = [
    (1, "Netherlands", "Laptop", 10),
    (2, "Netherlands", "Scanner", 5),
    (3, "Belgium", "Laptop", 8),
    (4, "Netherlands", "Desktop", 12),
    (1, "Netherlands", "Laptop", 20),
    (2, "Germany", "Sign", 3),
]

TEAM_TABLES = {
    ACTIVITY: [employee[:4] for employee in EMPLOYEES],
    PROFILE: [employee[:1] + employee[4:] for employee in EMPLOYEES],
    SALES: [
        (sale_id, caller_id, "Acme", "Piet", 30, *rest)
        for sale_id, (caller_id, *rest) in enumerate(ORDERS, start=1)
    ],
}
TEAM_ROW_COUNTS = {dataset: len(rows) for dataset, rows in TEAM_TABLES.items()}

# Expected rows for each report, in output file order.
EXPECTED_REPORTS = {
    "it_data": [EMPLOYEES[0], EMPLOYEES[4], EMPLOYEES[1]],
    "marketing_address_info": [("Marktplein, 3,", "5678 CD")],
    "department_breakdown": [
        ("Games", 30000.0, "87.50%"),
        ("IT", 225000.0, "81.82%"),
        ("Marketing", 45000.0, "50.00%"),
    ],
    "top_3": [
        ("Games", "Dave", "87.50%", 30000.0, 1),
        ("IT", "Bob", "90.00%", 60000.0, 1),
        ("IT", "Alice", "80.00%", 90000.0, 2),
        ("IT", "Eve", "78.57%", 75000.0, 3),
    ],
    "top_3_most_sold_per_department_netherlands": [
        ("Games", "Desktop", 12, 1),
        ("IT", "Laptop", 30, 1),
        ("IT", "Scanner", 5, 2),
    ],
    "best_salesperson": [
        ("Belgium", "Carol", 8),
        ("Germany", "Bob", 3),
        ("Netherlands", "Alice", 30),
    ],
}
