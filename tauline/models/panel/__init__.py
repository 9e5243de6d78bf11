"""Panel models that predict the counterfactual (untreated) outcomes of treated cells."""
