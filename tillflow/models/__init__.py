"""Models trained on the shop's event data.

Each job trains only on data from before its cutoff. It publishes the trained model under `output_dir`, along with
a `quality` table that compares it with a simple baseline.
"""
