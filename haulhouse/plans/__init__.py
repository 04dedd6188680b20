"""Warehouse batch jobs that apply the operators to the freight model, from landing files through to Gold."""
