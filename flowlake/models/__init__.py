"""Training and evaluation of MLlib models on the nine flow features."""
