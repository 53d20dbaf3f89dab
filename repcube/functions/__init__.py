"""Column expressions shared by the operators (all built-in Spark functions).

``catalog`` reads statuses from the catalog's JSON detail; ``ids`` computes
stable hash ids of keys; ``parsing`` splits and types raw CSV lines;
``sizing`` decides by row counts about broadcasts and numbers of tasks.
"""
