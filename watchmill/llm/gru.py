"""Forward and backward passes of a bidirectional GRU with attention pooling (Cho et al., 2014).

Inputs have shape (step, feature, window), so every operation is vectorised across windows. ``mask`` (step, window) is
false on the padding after a short window, where the hidden state is unchanged and attention is zero. Both directions
are stacked on a leading axis and computed together.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Gates are stacked as (update, reset, candidate) and heads as (attention, output)."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": rng.normal(0, 0.1, (2, 2, hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_directions(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    return stacked[:, 0] + stacked[::-1, 1]


class ForwardPass:
    """Computes the ``logits`` of each window. Set ``learning`` to cache the activations that ``gradients`` needs."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        self._weights = weights
        self._inputs = _stack_directions(inputs)
        self._tape = []
        hidden_size = weights["recurrent"].shape[-1]
        state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
        head_outputs = []
        for step_inputs, step_mask in zip(
            self._inputs, _stack_directions(mask[:, None].astype(inputs.dtype))
        ):
            input_proj = weights["input"] @ step_inputs + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size] * step_mask
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            prev_state = state
            state = state + update * (candidate - state)
            head_outputs.append(weights["heads"] @ state)
            if learning:
                self._tape.append(
                    (prev_state, update, reset, candidate_proj, candidate, state)
                )

        # The output layer is linear, so it can be applied to each step's hidden states before pooling.
        scores, self._values = _sum_directions(np.stack(head_outputs)).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        d_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        d_weights["bias"] += d_logits.sum()
        d_values = self._attention * d_logits
        d_head_outputs = _stack_directions(
            np.stack([d_values * (self._values - self._pooled), d_values], axis=1)
        )
        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step, (
            prev_state,
            update,
            reset,
            candidate_proj,
            candidate,
            state,
        ) in reversed(list(enumerate(self._tape))):
            d_weights["heads"] += d_head_outputs[step] @ state.mT
            d_state = d_state + weights["heads"].mT @ d_head_outputs[step]
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_weights["input"] += d_input_proj @ self._inputs[step].mT
            d_weights["recurrent"] += d_hidden_proj @ prev_state.mT
            d_weights["gate_bias"] += d_input_proj.sum(axis=-1, keepdims=True)
            d_inputs[step] = weights["input"].mT @ d_input_proj
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        return d_weights, _sum_directions(d_inputs)


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    rate: float
    _moments: dict = field(default_factory=dict)
    _steps: int = 0

    def step(self, weights: Weights, gradients: Weights) -> None:
        """Apply one optimisation step to ``weights`` using ``gradients``."""
        self._steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0, 0))
            exp_avg, exp_avg_sq = self._moments[name] = (
                0.9 * exp_avg + 0.1 * gradient,
                0.999 * exp_avg_sq + 0.001 * gradient**2,
            )
            denominator = np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8
            weights[name] -= self.rate * exp_avg / (1 - 0.9**self._steps) / denominator
