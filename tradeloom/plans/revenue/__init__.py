"""Revenue calculations for mapped trades: grid multipliers, sales credit and revenue reports."""
