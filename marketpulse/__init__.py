"""marketpulse: marketplace sales, delivery, payment and review-sentiment
analytics as Spark jobs.

Raw exports are typed into a star schema (`sources`), rolled up to order
grain (`operators`), reported on (`plans`), labeled with a caller-supplied
sentiment model (`operators.sentiment`) and kept current from streams
(`streaming`).
"""

__version__ = "0.1.0"
