"""Entry points. Each job takes a session and a data folder, and returns its result.

Jobs that write take an `output_dir`. Without one they are trial runs, whose tables go to the
application's scratch folder and last until it ends.
"""
