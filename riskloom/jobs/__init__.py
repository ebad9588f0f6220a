"""Jobs that read from input paths and write to an output directory.

Each job overwrites its previous outputs, writes its reports alongside them and returns its main result. All
jobs can be run as `python -m riskloom <job>`.
"""
